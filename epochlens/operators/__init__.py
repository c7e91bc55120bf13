"""DataFrame -> DataFrame operators over recordings, samples and detections."""
