select benchmark_id, benchmark_name, benchmark_ticker from benchmarks
