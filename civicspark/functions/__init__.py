"""Column expressions. All run inside the JVM, except the HTML decoder in ``entities``."""
