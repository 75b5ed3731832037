"""Running streaming queries to completion with restartable state and idempotent sinks."""
