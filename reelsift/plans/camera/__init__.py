"""Camera detection: score frames, parse tensors and responses, and measure request latency."""
