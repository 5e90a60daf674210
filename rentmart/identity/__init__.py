"""Entity resolution for tenants. The source assigns a returning tenant a new id each time."""
