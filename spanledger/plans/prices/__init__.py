"""Price and asset tables built from provider quotes and listings."""
