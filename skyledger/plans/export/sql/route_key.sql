SELECT seq, origin, dest, origin || dest AS route_key FROM legs
