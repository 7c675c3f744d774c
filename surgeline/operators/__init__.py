"""DataFrame operators of the reaction pipeline; each works on batch and streams."""
