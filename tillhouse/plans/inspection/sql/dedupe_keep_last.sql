-- uses: current_user_docs
SELECT * FROM current_user_docs
