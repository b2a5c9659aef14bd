"""Tables built by decoding event logs and contract call responses."""
