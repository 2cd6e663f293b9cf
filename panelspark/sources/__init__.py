"""Readers and decoders: the stored panel, loaded cube cells, cube documents and uploaded CSV lines."""
