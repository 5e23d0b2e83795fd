"""Structured Streaming jobs that process input incrementally as it arrives.

Uploads can arrive weeks late and must still be processed exactly once, so no job uses a watermark.
Each job resumes from its checkpoint in the state directory without losing or duplicating rows.
"""
