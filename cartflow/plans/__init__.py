"""The order job as a whole (batch and per micro-batch) and its named queries."""
