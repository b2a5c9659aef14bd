"""A PySpark data warehouse for outbound cross-chain bridge token transfers."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
