"""framewise: motion analytics on camera frames with Spark.

Frames arrive as broker records (key, value) holding JSON messages with a
base64 raw picture, or as frames already flagged by edge devices. The
library keeps the latest frame of each camera per event-time second,
decides movement either from the producer's flag or from pixels compared
with the camera's background, and groups movement into sessions closed by
a still frame, an inactivity gap or a maximum length. Every job is a
DataFrame function that works in batch and, where it makes sense, in
Structured Streaming.
"""

__all__ = ["session"]
