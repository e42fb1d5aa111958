"""End-to-end batch jobs: each reads its inputs, writes its outputs and reports its metrics."""
