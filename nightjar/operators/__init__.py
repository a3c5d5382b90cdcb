"""Pure DataFrame operators: each takes tables and returns a result or a table's next state."""
