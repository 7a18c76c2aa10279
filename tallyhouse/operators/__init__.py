"""Storage-agnostic DataFrame transformations, parameterised by column names."""
