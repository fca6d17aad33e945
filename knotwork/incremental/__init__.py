"""Tables updated incrementally, in batches, from the edit feeds."""
