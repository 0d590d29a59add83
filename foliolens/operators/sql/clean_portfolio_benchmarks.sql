-- Benchmarks mapped to each portfolio, as received.
select portfolio_id, benchmark_id, is_primary
from portfolio_benchmarks
