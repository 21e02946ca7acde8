"""DataFrame transformations, independent of any job's sources and sinks.

Most are lazy. Those that detect hot keys, compute quantiles or iterate trigger Spark jobs when
called, and materialize their intermediate results in the shared scratch space.
"""
