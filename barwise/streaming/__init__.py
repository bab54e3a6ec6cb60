"""Structured Streaming jobs: live candles, live drawdown and live advice."""
