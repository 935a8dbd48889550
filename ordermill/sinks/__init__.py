"""Writers: versioned table publishing, quarantine CSV and partition overwrites."""
