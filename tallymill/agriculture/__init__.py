"""Agriculture: irrigation and field inspections."""
