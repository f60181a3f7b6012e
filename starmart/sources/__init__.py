"""Reading the raw extracts and laying out the stored warehouse."""
