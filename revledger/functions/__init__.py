"""Column expressions: byte decoding, name codes, money display and date labels."""
