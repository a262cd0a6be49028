"""Inputs and outputs: schemas, readers, decoders, message streams, keyed upserts and storage folders."""
