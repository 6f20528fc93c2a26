"""Streaming: queue decoding, exactly-once archiving, the live auPRC series and model-reloading scoring."""
