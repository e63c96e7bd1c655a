"""The datasets: staging, resolution, attribution, marts, profiling, checks and reports.

Every function takes DataFrames and returns a lazy DataFrame; nothing runs
until a caller writes or collects the result.
"""
