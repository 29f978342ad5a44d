SELECT * FROM request_sections WHERE source = 'bronze'
