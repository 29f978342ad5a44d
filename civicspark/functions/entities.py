"""HTML entity decoding, the only operation that has no built-in Spark function.

The UDFs are nested functions so that they are pickled by value, and executors need only the
standard library and Arrow.
"""

import html

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, when


def unescape(text: Column) -> Column:
    """Decode one level of HTML entities. Only strings containing ``&`` are sent to the UDF."""

    @arrow_udf("string")
    def decode_entities(batch: pa.Array) -> pa.Array:
        decoded = [value and html.unescape(value) for value in batch.to_pylist()]
        return pa.array(decoded, pa.string())

    return coalesce(decode_entities(when(text.contains("&"), text)), text)


def unescape_each(texts: Column) -> Column:
    """Decode one level of HTML entities in each element of a string array."""

    @arrow_udf("array<string>")
    def decode_entities(batch: pa.Array) -> pa.Array:
        decoded = [
            values and [value and html.unescape(value) for value in values]
            for values in batch.to_pylist()
        ]
        return pa.array(decoded, pa.list_(pa.string()))

    return decode_entities(texts)
