"""Streaming jobs that update their results incrementally as files arrive.

Rows may arrive years late and must not be dropped, so no job sets a watermark. Each job resumes
from its checkpoint when restarted with the same output folder.
"""
