"""Apply, audit and improve priority-ordered text matching rules."""
