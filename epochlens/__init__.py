"""epochlens: epoched multichannel signal analytics on Spark.

Recordings of subjects responding to word stimuli are cut into fixed-length
epochs, labelled with the stimulus word and its class, summarised with moving
and block statistics per channel, and scanned for windows whose cross-channel
activity exceeds a baseline. Everything is expressed as DataFrame plans so the
same code runs on a laptop and on a large cluster.
"""

from epochlens.config import DetectorParams

__all__ = ["DetectorParams"]
