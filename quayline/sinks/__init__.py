"""Writers: partitioned lake layers, exports, relational and catalog tables."""
