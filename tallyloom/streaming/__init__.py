"""Tables updated incrementally as files arrive, built from the same operators as their batch counterparts."""
