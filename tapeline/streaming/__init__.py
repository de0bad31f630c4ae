"""The speed layer: checkpointed streaming jobs whose sinks tolerate batch retries."""
