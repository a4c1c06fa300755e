"""Graph algorithms on the trip network, with zones as nodes and trips between them as weighted edges.

The fact table is aggregated once to one edge per route. The algorithms then run iterative joins on
those edges and checkpoint their state, so losing an executor costs at most one iteration.
"""
