"""Structured Streaming jobs: documents and export lines loaded as files arrive.

Every job reads a folder as a file stream with a fixed schema, keeps its progress
in a checkpoint folder, and writes each micro-batch to a path named by the batch id
(replacing that path), so a batch replayed after a stop rewrites exactly what it
wrote before: no file or line is lost or repeated across a restart.
"""
