"""Fixed schemas, table readers and text-format readers/writers."""
