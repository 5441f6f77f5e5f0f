"""Writers to external systems: message topics, key-value stores, search
indexes and relational tables.  Connection details are always options."""
