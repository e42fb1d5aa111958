"""Graph algorithms on the route network, with stations as nodes and routes as edges."""
