"""Query plans: the warehouse's named questions, composed from the operators."""
