"""Composed jobs: marts, stay-level derivations, coverage and nightly runs."""
