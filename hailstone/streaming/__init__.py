"""Streaming jobs that keep stored tables up to date as trip and weather files arrive.

Late records are never dropped, so no job uses a watermark. Unbounded state, such as the trips
seen so far, is kept in partitioned tables rather than Spark's state store. Results are
independent of arrival order, batch size and restarts.
"""
