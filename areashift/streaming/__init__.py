"""Structured Streaming jobs that keep warehouse tables current as census files arrive.

Census rows can arrive months late and must still be processed, so no watermark is set. Each job uses its
stored table as its state, and micro-batches only append to it.
"""
