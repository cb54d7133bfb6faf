"""Update catalog maintenance."""
