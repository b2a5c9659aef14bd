"""Core tables for the home chain, parsed from raw RPC responses.

Parsing is expensive, so jobs that need blocks, logs or traces read the parsed tables from the source directory
when available and fall back to parsing the raw responses.
"""
