"""Streaming: replay of stored feeds, event-ordered stateful processors, sinks and jobs."""
