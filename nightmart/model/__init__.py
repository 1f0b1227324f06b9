"""The star schema and its business rules, as lazy DataFrame transformations with no I/O."""
