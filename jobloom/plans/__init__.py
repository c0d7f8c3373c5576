"""Runnable jobs: each reads its inputs, applies the operators and publishes its outputs."""
