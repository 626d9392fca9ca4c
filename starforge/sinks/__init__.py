"""Writers: table replacement and publishing a set of tables under a namespace."""
