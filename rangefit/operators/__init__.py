"""DataFrame → DataFrame operators of the compression and audit workflow."""
