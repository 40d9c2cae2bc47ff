"""``Column -> Column`` helpers built from Spark's own functions: transcript tags, white space,
control characters, length caps, markup removal, and JSON line parsing into VARIANT."""
