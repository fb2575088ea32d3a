"""Row-level decisions as DataFrame operators: validation rules, the outcome of every
inbound record (first-wins dedupe, fitting, stored-key checks), the insert-if-absent
entry for staged rows, and all channels in one arrival order."""
