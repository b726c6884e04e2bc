"""Generic DataFrame transformations, independent of any table or storage path."""
