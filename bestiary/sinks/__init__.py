"""Writers that publish tables without exposing partially written output."""
