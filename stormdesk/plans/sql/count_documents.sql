SELECT count(*) AS count FROM docs
