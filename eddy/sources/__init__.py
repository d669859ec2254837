"""Readers: message-bus frames, plain-text folders and replayable event tables."""
