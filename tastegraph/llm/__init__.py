"""Text operators for preparing language-model training data.

Every operator takes DataFrames and returns DataFrames.  They read only the
columns they name, so extra columns of any name are ignored or passed through
untouched.  ``jobs`` holds ready-made jobs over a folder of tables.
"""
