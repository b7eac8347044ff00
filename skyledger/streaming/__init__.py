"""Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and a warehouse, and returns a writer for the caller to set a trigger on. No job
sets a watermark: records can arrive months late and must still be processed. Results are independent of batch
boundaries, arrival order and restarts.

Batches only append their own rows, so write cost is proportional to batch size. Each job's read function merges them
with earlier rows (merge-on-read), and its ``fold_*`` function compacts the table by storing the merged result.
"""
