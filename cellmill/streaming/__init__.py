"""Structured Streaming jobs that process sequencer output, delivered files and alignments as they arrive.

Sequencing data can arrive days late and must not be dropped, so no job sets a watermark. State therefore
grows with the input: give each campaign its own store directory and use the RocksDB state store.
"""
