"""Jobs that validate records against rule sets, individual rules and custom rules."""
