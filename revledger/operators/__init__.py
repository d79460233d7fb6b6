"""DataFrame operators of the allocation and report pipeline."""
