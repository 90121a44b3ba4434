SELECT * FROM samples WHERE body = 'earth'
