"""Lightweight statistical models trained on vaccination events.

Each model is fitted from grouped counts, so training takes one or two passes at any scale and predictions are
deterministic.
"""
