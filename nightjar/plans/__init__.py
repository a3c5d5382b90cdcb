"""Jobs: read a tables folder, run the operators, write next states, return results."""
