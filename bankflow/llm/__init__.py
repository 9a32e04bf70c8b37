"""Operations that turn raw documents, chats and vectors into training data."""
