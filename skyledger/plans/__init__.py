"""Batch jobs that combine sources and operators, write results and report on them."""
