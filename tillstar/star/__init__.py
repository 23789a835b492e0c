"""The retail star schema, defined as pure DataFrame transformations."""
